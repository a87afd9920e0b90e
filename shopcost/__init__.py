"""shopcost: product costing for a sheet-metal plant, as Spark DataFrame transformations.

The library turns shop-floor job logs (laser, bending, welding), sheet layouts, bills of
materials, wage pools, price lists and meter usage into unit costs per part and product.
Every operator is a lazy DataFrame-to-DataFrame function; nothing is collected to the
Spark driver, so the same code runs on a laptop and on a large cluster.
"""

from shopcost.session import get_session, shared_dir

__all__ = ["get_session", "shared_dir"]
