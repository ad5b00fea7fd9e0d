"""Models trained on the cleaned views: prices, workshop demand, return visits, segments and recommendations."""
