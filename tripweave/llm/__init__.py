"""Operations for preparing language-model training data.

Each module holds one operation on tables of texts, vectors, pages or
conversations. Nothing else in the package depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Ship these modules' functions to Python workers by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
