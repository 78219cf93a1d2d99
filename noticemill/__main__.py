"""Entry point for ``python -m noticemill`` and for ``spark-submit``."""

import sys

from noticemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
