"""shelfwise: retail replenishment planning as Spark DataFrame jobs.

From sales lines, stock report exports, month-end stock values, product scores,
pack sizes and central reserves, shelfwise builds one order form per branch in a
single DataFrame plan: what the branch holds, what it sells per month, what it
may draw from the central warehouse, a box-rounded recommended order and an
A-D priority per product. It then checks the quantities branch managers ask
for and reports the resulting stock mix and the room left under each branch's
stock-value band.

Subpackages:

* ``sources``   -- declared input schemas and the ingest jobs (dedupe, fill-down,
                   quarantine, incremental and merge loads).
* ``functions`` -- Column-level helpers: key normalisation, exact rounding,
                   label parsing.
* ``operators`` -- DataFrame -> DataFrame building blocks of the plan.
* ``plans``     -- runnable jobs: each takes a SparkSession and an input folder.
* ``streaming`` -- Structured Streaming versions of the sales and request jobs.
"""

__version__ = "0.1.0"
