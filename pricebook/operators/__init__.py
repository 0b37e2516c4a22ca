"""Table-level operators over the company list, rename events, vendor responses and the price store."""
