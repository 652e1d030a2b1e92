"""Company account analytics: statements, discount costs, inactive customers and coupon ageing."""
