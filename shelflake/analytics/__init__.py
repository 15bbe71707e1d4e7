"""Business reports on sales, customers, staff and baskets."""
