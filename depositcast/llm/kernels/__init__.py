"""Small NumPy and Arrow routines that the operators run on one bounded batch inside a task."""
