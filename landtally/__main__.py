import sys

from landtally.cli import main

sys.exit(main())
