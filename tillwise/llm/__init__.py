"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Row-level annotators add columns to their input: they
preserve all rows and other columns, and overwrite any input column with the same name as an output
column. Null text is always treated as an empty string. Nothing else in the library imports this
package.
"""
