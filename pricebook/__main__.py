import sys

from pricebook.cli import main

sys.exit(main())
