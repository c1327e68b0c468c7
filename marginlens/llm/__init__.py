"""Operators that turn a raw text corpus into training data for a language model.

Nothing else in the library depends on this subpackage. Row-wise operators return their input with
additional columns. An input column with the same name as an output column is overwritten, all
other columns pass through, and duplicate rows get identical results.
"""
