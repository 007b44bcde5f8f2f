"""DataFrame-to-DataFrame operators of the courier jobs, shared by batch and streaming."""
