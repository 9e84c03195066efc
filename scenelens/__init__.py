"""scenelens: image-classification analytics on Spark.

Labelled image folders, feature archives of image embeddings and streams of
video frames become DataFrames; classes are learned with MLlib, scored in
batch or as a stream, and evaluated with accuracy, confusion matrices and
cosine similarity -- all as distributed DataFrame jobs.
"""

__version__ = "0.1.0"
