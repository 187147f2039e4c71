"""DataFrame operators: assignment, totals, rollover, denominators, checks, seeds and IPF."""
