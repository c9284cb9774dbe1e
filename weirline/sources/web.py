"""Per-thread HTTP client with keep-alive connections, redirect handling and decompression."""

import gzip
import http.client
import ssl
import urllib.request
import zlib
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import urldefrag, urljoin, urlsplit

from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
# A request fails on reaching this many redirects; the last one is not followed.
MAX_REDIRECTS = 10
_DEFAULT_PORTS = {"http": 80, "https": 443}
_READ_BYTES = 1 << 16


class TooManyRedirects(OSError):
    """Raised when a request reaches ``MAX_REDIRECTS``, usually because of a redirect loop."""


def resolve_redirect(url: str, location: str) -> tuple[str, bool]:
    """Return the redirect target and whether it is same-origin, so credentials can be forwarded."""
    target = urldefrag(urljoin(url, location)).url
    return target, _get_origin(target) == _get_origin(url)


def decompress(body: bytes, content_encoding: str | None) -> bytes:
    """Decompress the body if it is gzip- or deflate-encoded. Raises if truncated or corrupt."""
    encoding = (content_encoding or "").strip().lower()
    if body and encoding in ("gzip", "x-gzip"):
        return gzip.decompress(body)
    return zlib.decompress(body) if body and encoding == "deflate" else body


class HttpClient:
    """Client for GET requests that reuses one keep-alive connection per server."""

    def __init__(
        self,
        headers: Mapping[str, str],
        timeout_s: float,
        handlers: Iterable[urllib.request.BaseHandler],
        clock: Callable[[], float],
    ) -> None:
        self.headers = {**headers, "Accept-Encoding": "gzip, deflate"}
        self.timeout_s, self.clock = timeout_s, clock
        self.connections = _KeepAliveHandler()
        self.opener = urllib.request.build_opener(
            *handlers, self.connections, _PassthroughResponseHandler()
        )

    def get(self, url: str) -> dict:
        """Return the final ``http_status``, plus ``content_type`` and ``body`` if it is 200."""
        headers = dict(self.headers)
        deadline = self.clock() + self.timeout_s
        for _ in range(MAX_REDIRECTS):
            request = urllib.request.Request(url, headers=headers)
            with self.opener.open(request, timeout=self.timeout_s) as response:
                # Always consume the body so that the connection can be reused.
                body = self._body(response, deadline)
            status = response.status
            response_headers = response.headers
            if status == 200:
                body = decompress(body, response_headers["Content-Encoding"])
                return {
                    "http_status": status,
                    "content_type": response_headers["Content-Type"],
                    "body": body,
                }
            if status not in REDIRECT_STATUSES or not response_headers["Location"]:
                return {"http_status": status}
            url, same_origin = resolve_redirect(url, response_headers["Location"])
            if not same_origin:
                headers.pop("Authorization", None)
        raise TooManyRedirects

    def hang_up(self) -> None:
        """Close all connections. The next request opens a new one."""
        while self.connections.by_server:
            self.connections.by_server.popitem()[1].close()

    def _body(self, response: http.client.HTTPResponse, deadline: float) -> bytes:
        body = bytearray()
        while self.clock() <= deadline:
            if not (chunk := response.read1(_READ_BYTES)):
                if response.length and response.status == 200:
                    raise ConnectionAbortedError
                return bytes(body)
            body += chunk
        raise TimeoutError


class _KeepAliveHandler(urllib.request.HTTPSHandler, urllib.request.HTTPHandler):
    """Keep-alive replacement for urllib's default handlers, which disconnect after each request."""

    handler_order = urllib.request.HTTPHandler.handler_order + 1

    def __init__(self) -> None:
        # Loading certificates is slow, so defer it until the first HTTPS connection.
        urllib.request.AbstractHTTPHandler.__init__(self)
        self._context = None
        self.by_server: dict[tuple, http.client.HTTPConnection] = {}

    def do_open(self, http_class, req, **options) -> http.client.HTTPResponse:
        if req.host != urlsplit(req.full_url).netloc:
            # Delegate proxied requests to urllib, which handles tunneling.
            return super().do_open(http_class, req, **options)
        if (server_key := (http_class, req.host)) not in self.by_server:
            self.by_server[server_key] = http_class(
                req.host, timeout=req.timeout, **options
            )
        connection = self.by_server[server_key]
        was_open = connection.sock is not None
        try:
            connection.request("GET", req.selector, headers=dict(req.header_items()))
            return connection.getresponse()
        except (ConnectionError, ssl.SSLEOFError):
            connection.close()
            if not was_open:
                raise
            # Servers close idle connections without notice, so reconnect and retry once.
            return self.do_open(http_class, req, **options)


class _PassthroughResponseHandler(urllib.request.HTTPErrorProcessor):
    """Handler that returns every response as is, instead of raising or following redirects."""

    def http_response(self, request, response):
        return response

    https_response = http_response


def _get_origin(url: str) -> tuple:
    parts = urlsplit(url)
    if parts.scheme not in _DEFAULT_PORTS:
        raise ValueError("Only http and https addresses are followed")
    return parts.scheme, parts.hostname, parts.port or _DEFAULT_PORTS[parts.scheme]
