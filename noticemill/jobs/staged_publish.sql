SELECT * FROM member_info
