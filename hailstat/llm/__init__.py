"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer `doc_id` and a string
`text`, and returns every row with result columns appended. Other columns pass through regardless
of name, except that a result column overwrites an input column of the same name.

`queries` applies each operator to a dataset directory. Nothing else in the library imports this
package. Executors must be able to import it.
"""
