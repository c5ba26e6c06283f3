"""Scope analysis: which rows a count includes, and the effect of alternative cutoffs or filters."""
