"""DataFrame-to-DataFrame operators shared by table jobs and stream micro-batches."""
