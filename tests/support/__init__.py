"""Small handwritten test inputs and single-machine reference implementations of the jobs."""
