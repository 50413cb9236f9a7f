"""Writers and readers of saved run results."""
