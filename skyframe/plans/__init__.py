"""Composed jobs: the batch report, the quality report, the dashboard and the stores."""
