"""Query plan utilities for data skew handling and fault tolerance on large inputs."""
