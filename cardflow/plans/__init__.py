"""Composed jobs that read and write a warehouse of Parquet tables."""
