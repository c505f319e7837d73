"""DataFrame operators: fraud rules, CTR, click-display attribution, profiles and data quality."""
