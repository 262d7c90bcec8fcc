"""Models, marts, reports, checks and whole warehouse runs."""
