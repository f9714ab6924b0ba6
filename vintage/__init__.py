"""vintage: point-in-time history of revised data, built on Spark DataFrames.

Company filings are reported many times over: every filing repeats earlier periods,
sometimes with a corrected value.  This package keeps every published value, turns
re-reports into a version history with knowledge windows, and answers "what was
known on date D?" for one company or for all of them at once.  On top of that
history it derives unreported fourth quarters, scores every company at every
month-end and audits restatements.

Subpackages:

* ``functions`` - column expressions (surrogate keys, strict dates, rounding, signals)
* ``sources``   - readers and writers (input tables, filing documents, stored tables, CSV)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - whole jobs of the form ``job(spark, data_dir, ...) -> DataFrame``
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

from vintage.config import Settings

__all__ = ["Settings"]
