"""Storage for results and state. This package never deletes or overwrites files."""
