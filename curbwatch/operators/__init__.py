"""DataFrame operators that transform events and policies into matches, panes and violations."""
