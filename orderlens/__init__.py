"""orderlens: clean, profile, analyse and synthesise e-commerce order tables on Spark.

Every operator is a plain function over Spark ``DataFrame`` and ``Column`` objects built from
Spark's own expressions, so Catalyst can push filters into the scan, prune columns and plan the
shuffles.  Modules:

* ``orderlens.schema``     - the 16-column order table and its value domains
* ``orderlens.functions``  - column expressions (text normalisation, IDs, repeatable draws)
* ``orderlens.operators``  - row rules, integrity checks, profiling, sales analytics, synthesis
* ``orderlens.plans``      - cleaning pipelines and end-to-end jobs built from the operators
* ``orderlens.sources``    - table, CSV and export readers and writers
* ``orderlens.streaming``  - the same cleaning and reports as restartable streaming queries
* ``orderlens.jobs``       - ready-to-run jobs that take a session and a folder of tables
"""

__version__ = "0.1.0"
