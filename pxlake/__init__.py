"""pxlake: patient-experience survey analytics on Apache Spark.

Survey definitions, questionnaire responses and the clinical context around
them are stored as HL7 FHIR JSON resources, usually in the relational layout
of a FHIR server (a resource registry plus a table of version bodies).  This
package turns that store into scored answer facts, dimensions and experience
metrics with Spark's DataFrame API, and generates, validates, bundles and
reloads survey responses at scale.

Modules:

* ``pxlake.sources``   - readers for the store tables, NDJSON exports, bundle
  files, definition files and header CSV files.
* ``pxlake.functions`` - column expressions (JSON access, time parsing,
  reference normalisation, hashing, text).
* ``pxlake.operators`` - DataFrame-to-DataFrame operators.
* ``pxlake.plans``     - end-to-end jobs that write tables and files.
* ``pxlake.streaming`` - Structured Streaming maintenance of the answer fact
  and the monthly trend.
* ``pxlake.queries``   - one callable per named query, ``(spark, root)``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value.

    pandas UDFs and ``mapInPandas`` functions then reach the executors with
    their code, so workers need PySpark but not this package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # PySpark absent: nothing to configure
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
