import sys

from trendlake.cli import main

sys.exit(main())
