import sys

from alicerce.cli import main

sys.exit(main())
