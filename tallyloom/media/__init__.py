"""Decoding, feature extraction, detection and scoring for images and audio in binary columns.

Spark partitions the files, and small NumPy helpers process them within each task. Decoded pixels
and samples stay local to the task; only features and scores are returned.
"""
