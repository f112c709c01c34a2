"""The location client against a slow service made up for this test."""

import io
import threading
import time

import pandas as pd

from rillet.functions.udfs import HttpLocationClient


def test_requests_wait_together_and_each_address_is_asked_once():
    lock, asked, running, most = threading.Lock(), [], [0], [0]

    def slow_service(url, timeout):
        with lock:
            asked.append(url)
            running[0] += 1
            most[0] = max(most[0], running[0])
        time.sleep(0.05)
        with lock:
            running[0] -= 1
        if url.endswith("10.0.0.7"):
            raise TimeoutError
        return io.BytesIO(f'{{"province": "P", "city": "{url[-1]}"}}'.encode())

    client = HttpLocationClient("http://geo.invalid/{ip}", opener=slow_service, requests=4)
    ips = [f"10.0.0.{i}" for i in range(10)] * 3 + [None]
    found = client.locate(pd.Series(ips))
    assert len(asked) == 10 and 1 < most[0] <= 4
    assert found["city"].tolist() == [None if ip in (None, "10.0.0.7") else ip[-1] for ip in ips]
