"""shelfwise: a Spark-native engine for book collections.

It turns a folder listing of book files (or fetched web pages and download
responses) into a corpus, weights the words by TF-IDF, computes cosine
similarity between books, recommends the closest books and summarizes each
book by its most frequent keywords. Every operator is a lazy
``DataFrame -> DataFrame`` (or ``Column -> Column``) function built from
Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
