"""Views, reports, integrity checks, postings and sketches over the tables."""
