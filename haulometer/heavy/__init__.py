"""Heavy-vehicle fulfilment, revenue and dispatch metrics by vehicle size and trip distance."""
