"""Column expressions shared by the operators: JSON records, time buckets,
title text and leader selection. All are built-in Spark expressions."""
