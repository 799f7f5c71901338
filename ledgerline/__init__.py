"""ledgerline: business analytics as composable Spark DataFrame operators.

Modules:

* ``sources``   - typed table readers, file routing, snapshot tables and sinks.
* ``functions`` - column-level helpers (calendar, text, bands, safe arithmetic).
* ``operators`` - generic DataFrame -> DataFrame operators (cleaning, joins,
  metrics, windows, statistics, models, time series, text, graphs).
* ``plans``     - domain jobs built from the operators: beverage sales,
  contact centre, credit risk, people and the waste register.
* ``streaming`` - incremental file ingestion with Structured Streaming.
"""

import sys

from ledgerline.session import get_session, scratch_root

try:
    # Grouped pandas functions defined in this package are shipped to Python
    # workers by value, so executors need no separate install of the package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["get_session", "scratch_root"]
