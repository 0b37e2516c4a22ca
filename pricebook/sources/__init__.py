"""Readers and writers: the company list, the price store, old CSV exports, reports and the vendor."""
