"""Reports and models over the current state of the shop's orders, products, customers and returns."""
