"""Model fitting and scoring on MLlib, with feature statistics fitted on training rows only."""
