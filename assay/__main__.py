"""``python -m assay``: see ``assay.cli``."""

import sys

from assay.cli import main

sys.exit(main())
