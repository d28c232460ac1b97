"""Clustering of low-dimensional numeric data: k-means, silhouette scores and DBSCAN."""
