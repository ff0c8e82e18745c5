"""Named plans over one input folder, and the jobs that write the store."""
