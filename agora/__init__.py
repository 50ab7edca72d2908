"""Forum analytics on Spark: loading, checking, relating and measuring Q&A forum tables."""

# Part of every stateful job's folder key, so state written by another
# version of the library is never resumed by this one.
__version__ = "0.1.0"
