"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. All operators follow three conventions:

* They select only the columns they need, so extra input columns never collide with their intermediate columns.
* Input columns listed in ``keep`` are passed through, unless an output column with the same name replaces them.
* Empty input produces an empty result with the usual schema.
"""
