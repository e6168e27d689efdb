"""Column-level helpers: keys, parsing, calendar parts, recodes and row statistics."""

from foldwise.functions.scalars import *
