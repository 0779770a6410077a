"""Shared-truck freight: demand, fulfilment, trips, routes and the daily history.

Unless documented otherwise, functions expect the caller to have filtered internal customers out of ``orders``.
Freight timestamps are stored in UTC and reported by local date.
"""
