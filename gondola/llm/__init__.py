"""Operators that turn a corpus of documents into training data for a language model.

A document table has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

* null text is treated as an empty string, and empty input produces empty output;
* each input row produces one output row, including rows with null or duplicate ids and fully duplicated rows;
* when input columns are passed through, an output column replaces any input column with the same name.

Intermediate tables are written to shared storage, so losing an executor only requires retrying its running tasks.
"""
