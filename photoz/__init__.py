"""Photometric-redshift analytics on Spark.

The package is a library of ``DataFrame -> DataFrame`` operators for building a
galaxy catalog from survey tables, engineering features, scoring and studying
redshift models, handling scoring requests in batch or as a stream, and turning
redshifts into distances and 3-D positions.

Layout:

* ``sources``   readers, decoders and sinks
* ``functions`` column expressions (features, distances, mixtures)
* ``operators`` distributed operators built from those expressions
* ``plans``     named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming`` Structured Streaming versions of the request jobs
"""

__version__ = "0.1.0"
