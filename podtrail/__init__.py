"""Spark analytics over recorded Kubernetes pod states of Spark job runs."""
