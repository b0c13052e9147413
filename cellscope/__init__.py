"""cellscope: Spark jobs for labelled cell-image archives and binary classifiers.

The library works on five tables: a binary-file listing of the image archive
(``path, modificationTime, length, content``), per-image model scores, per-epoch
training history, an append-only run registry and saved checkpoint tensors.

Modules
-------
sources     readers for those tables and archive path parsing
functions   column expressions and small per-row numeric helpers (PNG decoding,
            image warps, the convolutional network's forward pass and training step)
operators   DataFrame -> DataFrame building blocks (dataset preparation, images,
            evaluation, training, training-history analytics and scoring)
plans       whole jobs of ``(spark, tables_dir)`` that read the tables and
            compose the operators
streaming   Structured Streaming versions of ingest, scoring and run monitoring
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
