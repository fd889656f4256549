"""Models trained on warehouse history: identity match probability, loan default risk and cross-sell propensity."""
