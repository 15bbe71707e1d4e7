"""Jobs that build each layer of the lake, and the daily pipeline that orchestrates them."""
