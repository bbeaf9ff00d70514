"""Prepare text corpora for language-model training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package.
"""

from ovenlog.session import register_pickle_by_value

register_pickle_by_value(__name__)
