"""House move metrics at any time grain: funnel, service levels, allocation, fares, vendors and support."""
