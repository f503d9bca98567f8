"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring says otherwise:

* null text is treated as an empty string, and text is never truncated;
* a null ``doc_id`` sorts last, and rows with a duplicate ``doc_id`` remain separate documents;
* an input column with the same name as an output column is overwritten, and no other column is inspected;
* empty input produces an empty result with the usual schema.
"""

from pyspark import cloudpickle

import cordon

# Pickle this package by value so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(cordon)
