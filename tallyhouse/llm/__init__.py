"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. It is pickled by value, so executors
need only NumPy, PyArrow, xxhash, regex, pyahocorasick and tokenizers.
"""

from tallyhouse.workspace import pickle_module_by_value

pickle_module_by_value(__name__)
