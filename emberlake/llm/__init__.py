"""Operators for preparing training data from a text corpus. The rest of the library does not depend on them."""
