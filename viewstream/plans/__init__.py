"""The reports: one module per area, each with pure DataFrame functions and folder entry points."""
