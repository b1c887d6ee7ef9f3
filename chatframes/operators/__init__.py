"""DataFrame-to-DataFrame jobs over landed pages and the tables derived from them."""
