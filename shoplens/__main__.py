"""Run ``python -m shoplens``; see :mod:`shoplens.cli`."""

import sys

from shoplens.cli import main

sys.exit(main())
