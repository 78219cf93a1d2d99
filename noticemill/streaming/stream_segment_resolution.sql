-- uses: segment_resolution
SELECT * FROM segment_resolution
