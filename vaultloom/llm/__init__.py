"""Operators that prepare a text corpus for training a language model. The warehouse does not depend on them."""
