"""Preparing text and vectors for training language models: near-duplicate and
repeat removal, filtering, mixing, formatting and tokenising."""

import sys

from hirelake.session import ship_by_value

ship_by_value(sys.modules[__name__])
