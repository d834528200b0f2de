import sys

from starmetrics.cli import main

sys.exit(main())
