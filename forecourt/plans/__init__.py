"""DataFrame transformations for the cleaning views and the reports and analyses built on them."""
