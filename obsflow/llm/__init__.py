"""Operators that turn raw text into training data for language models.

| Module | What it does |
|---|---|
| ``warc`` | Writes and reads web archives through a table of payload chunks |
| ``quotations`` | Links quotes to their originals and sorts conversations in reply order |
| ``quality`` | Filters out low-quality documents, and hosts whose documents mostly fail checks |
| ``lines`` | Removes lines that already appear in an earlier document |
| ``simhash`` | Clusters near-duplicate documents |
| ``suffixes`` | Removes long duplicate byte sequences |
| ``passages`` | Finds passages that were copied with edits |
| ``nearest`` | Runs an exact top-k inner product search for each query |
| ``mixing`` | Upsamples and downsamples documents to match target source weights |
| ``packing`` | Packs tokens into windows that each match the target mixture |

Documents are rows with ``doc_id`` and ``text``; some operators also require ``source``. Other
columns may have any name, but are overwritten by operator output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
