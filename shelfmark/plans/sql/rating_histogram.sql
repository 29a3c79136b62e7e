SELECT bin, lower_edge, upper_edge, n_books FROM histograms WHERE filter_id IS NULL
